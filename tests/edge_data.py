"""A small hand-built shop log whose answers are worked out by hand.

User 2 has two identical profile rows, user 8 has none, user 7 has an
empty profile, one action is blank and item 13 is only clicked.
"""

from shopper_analytics import schemas

LOG = [
    (1, 10, 1, 100, 5, "0511", 2),
    (1, 10, 1, 100, 5, "1111", 2),
    (1, 11, 1, 100, 5, "1111", 1),
    (2, 10, 1, 100, 5, "1111", 3),
    (2, 12, 2, 200, None, "1111", 2),
    (3, 12, 2, 200, None, "1110", 2),
    (3, 13, 2, 300, 6, "1110", 0),
    (3, 11, 1, 100, 5, "1110", None),
    (4, 11, 1, 100, 5, "1111", 2),
    (5, 12, 2, 200, None, "1111", 2),
    (6, 14, 3, 400, 7, "1111", 2),
    (7, 14, 3, 400, 7, "1111", 2),
    (8, 9, 3, 400, 7, "1111", 2),
    (8, 9, 3, 400, 7, "1111", 3),
    (9, 13, 2, 300, 6, "1111", 0),
]

INFO = [
    (1, 1, 0),
    (2, 2, 1),
    (2, 2, 1),
    (3, 3, 2),
    (4, 7, 0),
    (5, 8, 1),
    (6, 0, 0),
    (7, None, None),
    (9, 4, 1),
]

TRAIN = [
    (1, 100, 1),
    (2, 200, 0),
    (3, 100, 0),
    (7, 400, 1),
    (8, 400, 0),
    (9, 999, 0),
]


def frames(spark):
    log = spark.createDataFrame(LOG, schemas.USER_LOG)
    info = spark.createDataFrame(INFO, schemas.USER_INFO)
    train = spark.createDataFrame(TRAIN, schemas.TRAIN_PAIRS)
    test = spark.createDataFrame([(u, m, None) for u, m, _ in TRAIN], schemas.TEST_PAIRS)
    return log, info, train, test
