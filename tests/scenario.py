"""Shared test data: nine ticks in two batches, small enough to compute the expected bars by hand."""

from tests.support import at

FIRST_BATCH = [
    (1, "7203", 2750.0, at("2024-01-04 15:30")),
    (2, "7203", 2760.0, at("2024-01-05 09:00")),
    # Revises tick 2 within the batch.
    (3, "7203", 2761.5, at("2024-01-05 09:00")),
    (4, "6758", 13100.0, at("2024-01-05 09:00")),
    (5, "7203", 2765.0, at("2024-01-05 09:04")),
    (6, "7203", 2770.0, at("2024-01-05 09:05")),
]
SECOND_BATCH = [
    # Revises tick 6 across batches.
    (7, "7203", 2768.0, at("2024-01-05 09:05")),
    # Arrives late and supersedes tick 5 in its five-minute bucket.
    (8, "7203", 2759.0, at("2024-01-05 09:01")),
    # Falls exactly on the day boundary.
    (9, "7203", 2755.0, at("2024-01-05 00:00")),
]
TICKS = FIRST_BATCH + SECOND_BATCH

FIRST_ONE_MINUTE_IDS = [1, 3, 4, 5, 6]
FIRST_FIVE_MINUTE_IDS = [1, 4, 5, 6]
ONE_MINUTE_IDS = [1, 3, 4, 5, 7, 8, 9]
FIVE_MINUTE_IDS = [1, 4, 7, 8, 9]
