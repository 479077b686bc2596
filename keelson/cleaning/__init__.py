"""Transform raw noon reports into one clean, audited row per ship and day."""
