"""Sources and sinks for quotes: tables, the snapshot archive and topics."""
