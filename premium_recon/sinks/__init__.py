"""Writers of report tables and journal files."""
