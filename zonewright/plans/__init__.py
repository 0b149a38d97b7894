"""End-to-end load plans: mapping specs, the models they define, and table refresh strategies."""
