"""Sources and sinks: the lake tables, Bronze documents, Silver and Gold folders, the bulk API."""
