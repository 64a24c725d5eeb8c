"""Pipeline jobs. Each job reads its sources, applies operators, writes tables or files, and reports its results."""
