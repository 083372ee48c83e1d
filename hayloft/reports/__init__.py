"""The ten standard reports: five on the operational tables and five on the warehouse."""
