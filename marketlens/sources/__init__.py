"""Sources and sinks: raw exports, CSV stand-ins and table refreshes."""
