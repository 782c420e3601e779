"""Writers for files, catalog tables, databases and topics. All are safe to rerun."""
