"""partnerlake: a Spark-native registry lake for company and partner records.

Zipped, delimited deliveries land in a raw Bronze layer, the latest snapshot of
each category is parsed into typed Silver tables, and a Gold profile per company
id (partner count, any foreign partner, target flag) is computed and published
for SQL. Every step is a DataFrame transform; the jobs in ``partnerlake.plans``
wire them to storage.
"""

__version__ = "0.1.0"
