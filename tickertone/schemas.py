"""Schemas of the tables that the library reads. Timestamps are UTC, stored without a time zone."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A post as returned by the forum API.
POST = struct_of(
    id=STRING,
    created_utc=DOUBLE,
    title=STRING,
    selftext=STRING,
    ups=BIGINT,
    downs=BIGINT,
    num_comments=BIGINT,
    subreddit=struct_of(display_name=STRING),
    permalink=STRING,
    author=struct_of(name=STRING),
    stickied=BOOLEAN,
    is_self=BOOLEAN,
)

RAW_POSTS = StructType([*POST.fields, StructField("fetched_at", TIME)])

SCORED_POSTS = struct_of(
    post_id=STRING,
    created_utc=TIME,
    title=STRING,
    text=STRING,
    upvote=INT,
    downvote=INT,
    comments=INT,
    subreddit=STRING,
    permalink=STRING,
    author_name=STRING,
    stock=STRING,
    saved_dt_utc=TIME,
    neg=DOUBLE,
    neut=DOUBLE,
    pos=DOUBLE,
    compound=DOUBLE,
)

# The history table as written by the jobs, with the cleaned text columns before the four sentiment scores.
HISTORY = StructType(
    [
        *SCORED_POSTS.fields[:-4],
        *struct_of(title_cleaned=STRING, text_cleaned=STRING),
        *SCORED_POSTS.fields[-4:],
    ]
)

# One daily entry in a price API response. The API returns every field as a string.
PRICE_ENTRY = struct_of(
    trade_date=STRING,
    open=STRING,
    high=STRING,
    low=STRING,
    close=STRING,
    adjusted_close=STRING,
    volume=STRING,
    dividend_amount=STRING,
    split_coefficient=STRING,
)

RAW_PRICES = struct_of(
    response_id=BIGINT, symbol=STRING, fetched_at=TIME, series=ArrayType(PRICE_ENTRY)
)

WATCHLIST = struct_of(ticker=STRING, name=STRING)

SEARCH_REQUESTS = struct_of(
    request_id=BIGINT,
    requested_at=TIME,
    ticker=STRING,
    post_limit=INT,
    sort_method=STRING,
    time_range=STRING,
)

DUMP_LINES = struct_of(line_id=BIGINT, file_name=STRING, landed_at=TIME, line=STRING)

POST_LABELS = struct_of(label_id=BIGINT, post_id=STRING, label=STRING, labelled_at=TIME)

LEXICON = struct_of(kind=STRING, word=STRING, weight=DOUBLE)

STOP_WORDS = struct_of(word=STRING)

LEMMAS = struct_of(word=STRING, lemma=STRING)

POST_REPLIES = struct_of(reply_id=BIGINT, post_id=STRING, body=STRING)

WORD_FORMS = struct_of(word=STRING, pos=STRING, lemma=STRING)
