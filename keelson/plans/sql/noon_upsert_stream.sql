SELECT * EXCLUDE (n_versions) FROM noon_dedupe
