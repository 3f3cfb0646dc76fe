"""Chains of persons over sliding windows, on small feeds written by the tests."""

from tests.compare import shuffled_bytes
from tests.feeds import START, write_feeds
from tidewell.plans import persons as plan


def replay(people):
    """Each person, in order of arrival, joins both windows that cover the arrival."""
    windows = {}
    for seq, second, first, last, age in sorted(people):
        for start in (second // 15 * 15 - 15, second // 15 * 15):
            windows.setdefault(start, []).append((first, last, age))
    return {
        start: (len(rows), "-->".join(r[0] for r in rows), "-->".join(r[1] for r in rows), sum(r[2] for r in rows))
        for start, rows in windows.items()
    }


def test_sliding_windows_at_the_turn_of_a_minute_and_with_untidy_rows(spark, tmp_path):
    # invented persons at the bounds of windows and minutes, alone in a window, before 1970, and in a crowd
    seconds = [-1_900_000_001, -1_900_000_000, 0, 10, 14, 15, 30, 44, 45, 59, 60, 74, 75, 119, 120, 300, 629, *[700 + i // 50 for i in range(900)]]
    people = [(seq, second, f"P{seq}", f"Family{seq % 3}", seq % 90) for seq, second in enumerate(seconds)]
    lines = [(seq, 1, second, f"{first},{last},{age}") for seq, second, first, last, age in people]
    others = [(2000, 1, 20, None), (2001, 1, 20, "no person"), (2002, 1, 20, "Unknown,Unknown,0"), (2003, 1, 900, "")]
    got = plan.persons_sliding_all(spark, write_feeds(spark, tmp_path, persons=[*lines, *others, *lines[::2]])).selectExpr(
        "unix_seconds(window_start) AS start", "unix_seconds(window_end) AS end", "person_count", "first_names", "last_names", "age_sum"
    )
    first = int(START.timestamp())
    want = {(first + start, first + start + 30, *figures) for start, figures in replay(people).items()}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_a_person_is_not_shuffled_once_per_sliding_window(spark, tmp_path):
    # invented persons, one a second
    lines = [(i, 1, i, f"P{i},Family{i % 9},{i % 90}") for i in range(6000)]
    out = plan.persons_sliding_all(spark, write_feeds(spark, tmp_path, persons=lines))
    assert sum(r.person_count for r in out.collect()) == 2 * len(lines)
    assert 0 < shuffled_bytes(out) < 150 * len(lines)
