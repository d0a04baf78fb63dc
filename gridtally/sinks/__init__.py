"""Writers for outgoing messages and external databases."""
