"""``DataFrame -> DataFrame`` steps. None reads files or collects rows."""
