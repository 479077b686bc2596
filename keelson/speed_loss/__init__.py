"""Speed loss in the manner of ISO 19030: each ship measured against its own clean hull.

Everything here works on at most one row per ship and day and partitions by ship, so the whole chain runs
in the stage that cleaning ends in, without a further shuffle.
"""
