"""Forum analytics on Spark: lookups, relationship joins, thread traversal,
rankings, audits, approximate summaries, batch changes and streaming
maintenance over the users / questions / replies / follows / likes tables
of a question-and-answer forum.
"""

__version__ = "0.3.0"

from threadfold.functions.keys import ALL, pick
from threadfold.sources.tables import Forum, forum_from_frames, load_forum, read_table

__all__ = ["__version__", "ALL", "Forum", "forum_from_frames", "load_forum", "pick", "read_table"]
