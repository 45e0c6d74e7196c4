"""Tables, sinks, end-to-end jobs and the reports over a folder of tables."""
