"""Sources and sinks: topic dumps and live topics, controller frames, legacy cells, the series store."""
