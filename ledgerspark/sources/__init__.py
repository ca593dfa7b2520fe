"""Sources and sinks: saved and remote API pages, and the run-folder table store."""
