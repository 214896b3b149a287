"""Jobs: slice-replacing loads, backfills, audits and the report runners."""
