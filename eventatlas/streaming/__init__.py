"""Structured Streaming jobs that incrementally update tables from a folder of incoming files.

Events arrive up to a year late and must still be counted, so no job uses a watermark. Spark's state
store is therefore used only for sums keyed by calendar period and area. State that grows with the
number of events, such as the ids used for deduplication, is stored in the target table itself.

Each `keep_*` function takes a streaming DataFrame and the path of its target table, and returns a
`LiveTable` to run.
"""
