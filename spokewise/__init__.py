"""spokewise: bike-share analytics on Spark.

Raw station, bike, rider and rental files are landed, typed and checked,
scored against six anomaly rules, folded into a type-2 star schema and
reported on through KPI views, with role-based masking and row filtering.
Every step is a DataFrame → DataFrame function so Catalyst sees one plan.
"""

__version__ = "0.1.0"
