"""sensorcast: Spark jobs for wearable motion-sensor recordings.

Label recordings by the rotation count in their file names, clean and summarise
their channels, train cross-validated PCA + decision-tree speed classifiers on
single samples or whole recordings, and score live feeds with Structured
Streaming. Everything is expressed with DataFrames, Spark SQL functions,
Spark ML and Structured Streaming.
"""

__version__ = "0.1.0"
