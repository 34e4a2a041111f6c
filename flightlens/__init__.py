"""flightlens: airline on-time analytics on Spark DataFrames, in batch and as streams.

The library cleans raw on-time records and flight messages into a typed
``flights`` table, answers the delay and traffic questions over it (airport
traffic, carrier / weekday / airport / route mean delays, per-group top-k
rankings, best two-leg itineraries) and keeps the same answers current from a
stream of flights in keyed result tables.

Every function maps DataFrames to DataFrames; nothing is collected to the
driver except bounded, already-aggregated results that a caller asks to show.
"""

from flightlens.schema import FLIGHT_FIELDS, QUESTIONS

__all__ = ["FLIGHT_FIELDS", "QUESTIONS"]
