"""Table loaders, file scans, parsers and sinks."""
