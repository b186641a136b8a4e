"""The reports, each a lazy DataFrame plan over :class:`PlantTables`."""
