"""Writers: whole-table replacement, per-key reports and raw files."""
