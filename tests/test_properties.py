"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from starflow.operators import analytics as A
from starflow.operators import sessions as S
from starflow.operators import star
from starflow.sources import tables as src
from tests.conftest import normalise


@pytest.mark.parametrize("parts", [1, 7])
def test_builds_ignore_partitioning(spark, tiny, parts):
    events, songs = src.event_stg(spark, tiny), src.song_stg(spark, tiny)
    e2, s2 = events.repartition(parts), songs.repartition(parts)
    for build in (lambda e, s: star.songplays(e, s), lambda e, s: star.users(e),
                  lambda e, s: star.songs(s), lambda e, s: star.artists(s),
                  lambda e, s: star.time(e), lambda e, s: S.gap_sessions(e),
                  lambda e, s: S.song_feedback(e), lambda e, s: A.top_songs(e)):
        assert normalise(build(events, songs).collect()) == normalise(build(e2, s2).collect())
