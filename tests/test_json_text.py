"""Which texts count as one JSON object, and how their values read. All texts are made up for the test."""

from pyspark.sql import functions as F

from tidemark.functions.json_text import is_one_object, json_values, object_fields, parse_record


def values(spark, texts, make):
    return [r[1] for r in sorted(spark.createDataFrame(list(enumerate(texts)), "n int, t string").select("n", make(F.col("t"))).collect())]


def test_exactly_one_object(spark):
    good = ["{}", ' {"a":1} ', '{"a":"}, 5]"}', '{"a":{"b":[1,2]},"a":2}']
    bad = ['{"a":1}, 5]', '{"a":1},0] junk', '{"a":1}{"b":2}', '{"a":1},"b":2', '{"a":1}}', '{"a":', "[1]", "1", "null", "",
           '{"a":01}', '{"a":1.}', '{"a":-}', "{'a':1}", '{"a":1},{"b":2}', '{"a":1}],[{"b":2}', '{"a":"x', None]
    assert values(spark, good + bad, is_one_object) == [True] * len(good) + [False] * len(bad)


def test_numbers_stay_as_written(spark):
    numbers = ["1.10", "1E5", "-0", "10000001.0", "7", "-2.5e+3", "123456789012345678901234567890.10"]
    texts = [f'{{"x": {n}, "customerId":{n} , "s":"a \\" 1.10: 2.50"}}' for n in numbers]
    assert values(spark, texts, lambda t: object_fields(t, ["customerId"])["customerId"]) == numbers
    assert values(spark, texts, lambda t: parse_record(t)["customerId"]) == numbers
    assert values(spark, texts, lambda t: json_values(t)[1]) == [[n, 'a " 1.10: 2.50', n] for n in numbers]
    nested = '{"customerId":{"b":2.50, "c":["1.0", 1.0, -0]}}'
    assert values(spark, [nested], lambda t: object_fields(t, ["customerId"])["customerId"]) == ['{"b":2.50,"c":["1.0",1.0,-0]}']


def test_long_texts_and_private_characters(spark):
    long = '{"customerId":' + "[" + "1.50," * 50_000 + '"' + '\\"x' * 50_000 + '"]}'
    assert len(values(spark, [long], lambda t: object_fields(t, ["customerId"])["customerId"])[0]) == len(long) - 15
    odd = '{"customerId":"1.10"}'
    assert values(spark, [odd], lambda t: object_fields(t, ["customerId"])["customerId"]) == ["1.10"]
