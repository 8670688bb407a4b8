SELECT gid, gnaf_pid, retired_pid, edits, earlier_date FROM predecessors WHERE gid IS NOT NULL
