"""vitrine: Spark-native analytics for marketplace sale, stock and product-view events.

The library reads JSON events from a topic (or JSON-line files, or an archived
table of topic records), types them once, and expresses every figure as a
DataFrame plan: windowed revenue, alerts, stock levels, customer and catalog
reports, data-quality checks and the streaming jobs that keep the serving
tables up to date.
"""

__version__ = "0.1.0"
