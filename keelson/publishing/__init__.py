"""Jobs that publish results for downstream systems.

Documents are never collected on a single node. Each is written as a directory of JSON Lines files, with one line per
ship or record, alongside a single-line header containing the fleet-wide metrics.
"""
