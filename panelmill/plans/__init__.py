"""Jobs that load a panel from raw files through the silver and gold layers into the warehouse."""
