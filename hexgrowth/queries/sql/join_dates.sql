SELECT gid, gnaf_pid, alias_principal, year_added, latitude, longitude FROM joined
