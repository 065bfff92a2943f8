"""A small forum made up for the tests: a shared name, one that differs in case, a
thread three replies deep, repeated links, and users and questions without any."""

from threadfold import schema
from threadfold.sources.tables import forum_from_frames

TABLES = {
    "users": [
        (11, "Mara", "Voss"), (12, "Jon", "Reed"), (15, "Mara", "Voss"), (16, "mara", "Voss"), (19, "Ines", "Okoro"),
    ],
    "questions": [
        (101, "Which glue?", "For oak", 12), (102, "Why rain?", "", 12), (105, "Best tea?", "Green", 19),
        (106, "Fix a zip?", "Stuck", 11), (107, "Old maps?", "Where", 12), (110, "Tall ladders?", "Safe", 16),
    ],
    "replies": [
        (1001, "Try hide glue", 101, None, 19), (1002, "Which brand?", 101, 1001, 12), (1003, "Any", 101, 1002, 11),
        (1004, "Sencha", 105, None, 12), (1007, "Or none", 105, 1004, 12), (1008, "Use wax", 106, None, 15),
        (1009, "Or epoxy", 101, None, 16),
    ],
    "question_follows": [(11, 101), (12, 101), (15, 101), (19, 105), (19, 105), (12, 106), (16, 106)],
    "question_likes": [(11, 105), (12, 105), (15, 105), (19, 105), (11, 101), (11, 101), (12, 110)],
}


def small_forum(spark, **extra):
    """The forum as DataFrames, with ``extra`` rows by table."""
    return forum_from_frames(**{
        name: spark.createDataFrame(rows + extra.get(name, []), schema.SCHEMAS[name]) for name, rows in TABLES.items()
    })
