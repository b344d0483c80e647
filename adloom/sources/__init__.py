"""Data sources and sinks: table directories, CSV uploads, databases and topics."""
