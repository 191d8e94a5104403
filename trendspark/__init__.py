"""trendspark: Spark jobs for trending-video data.

The package cleans per-country trending snapshots into one row per video,
ranks yearly keywords, parses and filters a replayed topic of video records,
detects bursts of activity (in batch and in Structured Streaming) and cuts
wide tab-separated dumps down to the columns a team needs.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function, so they chain with ``DataFrame.transform`` and run unchanged on a
laptop or a cluster.
"""

__version__ = "0.1.0"
