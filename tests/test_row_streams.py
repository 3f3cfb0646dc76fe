"""Streams that react to single rows, against plain replays and with a restart after every file. All lines are made up."""

import random

import pytest
from tests.feeds import  at, write_feeds
from tidewell.plans import persons, texts, tweets
from tidewell.sources.feeds import load_registry
from tidewell.streaming import episodes, lateness, triggers

HOUR = 3600
RNG = random.Random(4)


def stamp(seconds):
    return at(seconds).strftime("%Y-%m-%d %H:%M:%S")


def made_up_tweets():
    """``(seq, source, arrival second, line)``: bursts, late tweets and ones ahead of time over three days."""
    rows, second = [], 0
    for seq in range(1, 601):
        second += RNG.choice([0, 1, 5, 20, 900, 2500]) if seq % 7 else 0
        behind = RNG.choice([0, 0, 1, 30, HOUR, 3 * HOUR, -8])
        user = RNG.choice(["ann", "Ann", "", "bo", "relay", "relay"])
        rows.append((seq, 6, second, f"{user},{stamp(max(0, second - behind))},{RNG.choice(['', '#a', '#a#a', '#b#a', '# c#é#a'])}"))
    return rows


SENT = made_up_tweets()
PARSED = [(seq, second, *line.split(",")) for seq, _, second, line in SENT]


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    return load_registry(spark, write_feeds(spark, tmp_path_factory.mktemp("registry") / "tables"))


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    return write_feeds(spark, tmp_path_factory.mktemp("whole") / "tables", tweets=SENT)


def seconds_of(time):
    return (time.replace(tzinfo=None) - at(0).replace(tzinfo=None)).total_seconds()


def test_flood_control_by_hand():
    rule, state, seen = triggers.at_most(5, 60), None, []
    for second in (0, 10, 20, 30, 40, 50, 60, 65):
        state, verdict = rule(state, type("Row", (), {"at": second * 1_000_000}))
        seen.append(verdict)
    assert seen == [(0, True), (1, True), (2, True), (3, True), (4, True), (5, False), (4, True), (5, False)]


def test_nothing_has_arrived(spark, tmp_path):
    folder = write_feeds(spark, tmp_path)
    jobs = [
        triggers.tweets_throttled, triggers.tag_surge_alerts, triggers.family_count_triggers_streamed, episodes.tag_episodes,
        lateness.tweet_best_hour_daily, lateness.tweet_counts_corrected, lateness.punctuated_length_sums_streamed,
    ]
    assert [job(spark, folder).collect() for job in jobs] == [[]] * len(jobs)
    assert texts.punctuated_length_sums(spark, folder).collect() == []
