"""Hand-made rows with known answers for cleaning, keywords, records and dumps."""

from __future__ import annotations

import datetime as dt

from trendspark import schemas
from trendspark.operators import cleaning as C
from trendspark.operators import dumps as D
from trendspark.operators import keywords as K
from trendspark.operators import records as R
from trendspark.operators import snapshots as SN

UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def snapshot(video_id, title, channel, published, tags, views, description, *,
             comments_disabled=False, ratings_disabled=False, thumbnail="thumb", country="US",
             day=(2021, 3, 2)):
    return (video_id, title, published, "UC" + channel, channel, 10, ts(*day), tags, views, 1, 0, 0,
            thumbnail, comments_disabled, ratings_disabled, description, country, ts(*day, 1))


def raw_case(spark):
    rows = [
        snapshot("v1", "Cat Song", "Pets", ts(2021, 3, 1, 10), "cat|music", 100, "old"),
        snapshot("v1", "Cat Song", "Pets", ts(2021, 3, 1, 10), "cat|music", 200, "cat (live)"),
        snapshot("v1", "Cat Song", "Pets", ts(2021, 3, 1, 10), "cat|music", 200, "tie"),
        snapshot("v2", "Dog", "Pets", ts(2021, 4, 1), "dog", 50, "d"),
        snapshot("v2", "Dog", "Pets", ts(2021, 4, 1), "dog", 90, "d", comments_disabled=True),
        snapshot("v3", "Café Cat", "Chef", ts(2020, 12, 31, 23, 59, 59), "[None]", 10, None),
        snapshot("v4", "日本 2021", "News", ts(2021, 5, 1), "jp", 10, "d"),
        snapshot("v5", "Quiz", "123", ts(2021, 6, 1), "quiz", 10, "d"),
        snapshot("v6", "The Game", "Play", ts(2021, 1, 15, 8), "音楽", 500, "fun", thumbnail=None),
        snapshot("v6", "The Game", "Play", ts(2021, 1, 15, 8), "音楽", 400, "fun"),
        snapshot("v7", "Vote", "News", ts(2021, 7, 1), "vote", 10, "d", ratings_disabled=True),
    ]
    return spark.createDataFrame(rows + [rows[1]], schemas.SNAPSHOTS)


def test_cleaning_rules(spark):
    clean = C.clean_videos(raw_case(spark))
    got = sorted((r.video_id, r.title, r.view_count, r.tags, r.description, r.comments)
                 for r in clean.collect())
    assert got == [("v1", "Cat Song", 200, "cat music", "cat (live)", " "),
                   ("v3", "Caf Cat", 10, " ", " ", " "),
                   ("v6", "The Game", 400, "", "fun", " ")]


def test_dropped_reasons(spark):
    got = dict((r.video_id, r.reason) for r in C.dropped_videos(raw_case(spark)).collect())
    assert got == {"v2": "disabled", "v4": "no_letter", "v5": "no_letter", "v7": "disabled"}


def test_funnel_counts(spark):
    got = [(r.step, r.rows, r.videos) for r in C.cleaning_funnel(raw_case(spark)).orderBy("step_no").collect()]
    assert got[0] == ("input", 12, 7)
    assert got[2] == ("drop_incomplete", 11, 7)
    assert got[3] == ("most_viewed", 7, 7)
    assert got[4] == ("engagement_enabled", 5, 5)
    assert got[6] == ("has_letter", 3, 3)


def test_keywords_glued_and_spaced(spark):
    clean = C.clean_videos(raw_case(spark))
    stop = spark.createDataFrame([("the",), ("video",), ("the",)], schemas.STOPWORDS)
    glued = sorted(tuple(r) for r in K.count_words(K.video_tokens(clean, stop)).collect())
    assert glued == [("2020", "caf", 1), ("2020", "cat", 1), ("2021", "cat", 2),
                     ("2021", "live", 1), ("2021", "music", 1), ("2021", "songcat", 1)]
    spaced = sorted(tuple(r) for r in K.count_words(K.video_tokens(clean, stop, sep=" ")).collect())
    assert ("2021", "game", 1) in spaced and ("2021", "cat", 3) in spaced
    top2 = sorted(tuple(r) for r in K.top_words(K.count_words(K.video_tokens(clean, stop)), k=2)
                  .where("year = '2021'").collect())
    assert top2 == [("2021", "cat", 2), ("2021", "live", 1)]


def records_frame(spark, values):
    rows = [(None, v, "t", 0, i, ts(2023, 1, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORD)


def test_record_parsing(spark):
    good = "v1\tCat\tUC1\tPets\t2021-03-01 10:00:00+0000\tx"
    values = [good, "video_id\ttitle\tc\tct\tpublished_at", "a\tb", "", "\t\t\t",
              "v2\tt\tc\tct\t2021-02-30 10:00:00", "v3\tt\tc\tct\t2021-03-01 10:00"]
    recs = records_frame(spark, values)
    parsed = R.parse_records(recs).collect()
    assert [(r.offset, r.video_id) for r in parsed] == [(0, "v1")]
    assert parsed[0].event_time.replace(tzinfo=UTC).timestamp() * 1000 == 1614592800000
    reasons = dict((r.offset, r.reason) for r in R.record_rejects(recs).collect())
    assert reasons == {1: "bad_time", 2: "too_few_fields", 3: "too_few_fields",
                       4: "too_few_fields", 5: "bad_time", 6: "bad_time"}


def test_keyword_filter_literals(spark):
    recs = records_frame(spark, ["CAT and dog", "Education", "Cat", "abc"])
    assert [r.offset for r in R.keyword_filter(recs, ["cat", "dog"]).collect()] == [0, 1, 2]
    assert R.keyword_filter(recs, ["Cat"]).count() == 0
    assert R.keyword_filter(recs, ["a.c"]).count() == 0


def geo_line(values):
    return "\t".join(values)


def test_geo_dump_rules(spark):
    width = 34
    base = ["G"] + [f"f{i}" for i in range(1, width)]

    def with_nulls(idx):
        v = list(base)
        for i in idx:
            v[i] = "NULL"
        return geo_line(v)

    lines = [
        geo_line([" " + x + " " for x in base]),      # first line, padded: sets the width
        geo_line(base[:33]),                           # one field short
        geo_line(base + ["extra"]),                    # one field too many
        geo_line(base[:33] + [""]),                    # last field empty
        with_nulls([28, 29, 31, 32, 33]),              # no location
        with_nulls([28, 29, 31, 32]),                  # four of five
        with_nulls([1, 28, 29, 31, 32, 33]),           # six NULLs are kept
        with_nulls([1, 28, 29, 31, 32]),               # five counted over all fields
        "\t\t\t",                                      # only tabs
    ]
    df = spark.createDataFrame([(i, "geo.tsv.gz", i + 1, line) for i, line in enumerate(lines)],
                               schemas.DUMP_LINE)
    outcome = dict((r.line_id, r.outcome) for r in D.classify(df, D.GEO).collect())
    assert outcome == {0: "kept", 1: "rejected", 2: "rejected", 3: "rejected", 4: "no_location",
                       5: "kept", 6: "kept", 7: "no_location", 8: "rejected"}
    first = D.clean_dump(df, D.GEO).where("line_id = 0").collect()[0]
    assert (first.c1, first.c33) == ("f1", "f33")
    rejected = dict((r.line_id, r.fields) for r in D.rejected_lines(df, D.GEO).collect())
    assert rejected[8] == 0 and rejected[1] == 33


def test_tweet_projection_trims(spark):
    fields = ["T"] + [f" f{i} " for i in range(1, 16)]
    df = spark.createDataFrame([(0, "t.gz", 1, "\t".join(fields))], schemas.DUMP_LINE)
    row = D.clean_dump(df, D.TWEETS).collect()[0]
    assert [row[f"c{i}"] for i in D.TWEETS.columns] == [f"f{i}" for i in D.TWEETS.columns]


def test_profile_types(spark):
    prof = dict((r.column_name, (r.data_type, r.non_null, r.total_rows))
                for r in SN.profile(raw_case(spark)).collect())
    assert prof["description"] == ("string", 11, 12)
    assert prof["publishedAt"][0] == "timestamp"
    assert prof["comments_disabled"][0] == "boolean"
    assert prof["view_count"][0] == "bigint"


def test_most_viewed_ignores_copies(spark):
    raw = raw_case(spark)
    once = sorted(tuple(r) for r in SN.most_viewed_snapshot(raw.dropDuplicates()).collect())
    twice = sorted(tuple(r) for r in SN.most_viewed_snapshot(raw.unionByName(raw)).collect())
    assert once == twice
