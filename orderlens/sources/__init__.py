"""Sources and sinks: landed tables, CSV export records, stored layers."""
