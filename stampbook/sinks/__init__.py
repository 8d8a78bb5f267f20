"""Writers for files, fixed-name exports, catalog tables, incremental tables and rejected rows."""
