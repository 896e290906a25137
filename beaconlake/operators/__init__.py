"""DataFrame -> DataFrame operators over message tables and registries."""
