-- One typed sample per (run_id, ts) among well-formed log lines.
{samples}
