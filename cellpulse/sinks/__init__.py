"""Writers: delimited text, bucketed usage outputs, vectors and cluster exports."""

from cellpulse.sinks.text import (
    delimited_lines, write_cluster_members, write_delimited, write_lines,
    write_usage_buckets, write_vectors,
)

__all__ = ["delimited_lines", "write_cluster_members", "write_delimited", "write_lines",
           "write_usage_buckets", "write_vectors"]
