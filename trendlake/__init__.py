"""trendlake: re-runnable loading and reporting of trending-video snapshots on Spark."""
