"""tezgah: daily retail price analytics on Spark.

Landed raw responses (JSON, HTML, XML, text) become typed grocery, household and
fuel price observations; they are validated, deduplicated and loaded idempotently;
tracked baskets are chosen and repaired; product titles are matched across chains;
and daily completeness and price anomalies are reported. Every step is a
``DataFrame -> DataFrame`` operator so that Catalyst plans the whole job.
"""

__version__ = "0.1.0"
