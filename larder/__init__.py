"""larder: food-composition analytics on Spark.

The library turns the releases of a food-composition dump (measurements,
nutrients, foods and brand details), the records of a chunked REST extract and
a few small tutorial inputs into cleaned tables, nutrient profiles, rankings
and load reports.  Every job is a lazy DataFrame plan; jobs that must publish
something (reports, landed releases, warehouse tables) write through Spark's
own writers into a folder the caller names or into the session's shared
checkpoint folder.
"""

__all__ = ["session"]
