-- Single-revision pages that convert cleanly, flattened to the eight staged columns.
{flat_rows}
