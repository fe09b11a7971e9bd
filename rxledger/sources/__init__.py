"""Reading and writing datasets: format detection, CSV line parsing and sinks."""
