"""Output sinks: catalog tables and the schema that contains them."""
