"""corvid: Spark-native jobs for text, forum comments, page views, weather, web logs,
link graphs, message streams and two learned models.

Every operator is a function from DataFrame to DataFrame built from Spark's own
expressions, so Catalyst can prune columns, push filters into the scan and
generate code for whole stages. Jobs in ``corvid.plans`` read the input tables,
run the operators and write their outputs; ``corvid.streaming`` holds the
Structured Streaming versions.
"""

__version__ = "0.1.0"
