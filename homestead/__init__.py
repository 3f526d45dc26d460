"""Housing-records engine on Spark.

Reads assessor, owner and town-list exports, normalizes names, addresses and
ZIP codes, resolves records against a registry of states, counties, cities,
addresses and owners, finds duplicate addresses, and turns parcel loads and
corrections into reviewable change sets and new table versions. Every job is a
function from DataFrames to DataFrames; nothing is collected row by row.
"""

from homestead.sources.tables import Registry, open_registry

__all__ = ["Registry", "open_registry"]
