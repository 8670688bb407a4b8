SELECT gid, origin_pid, origin_date, versions FROM lineage
