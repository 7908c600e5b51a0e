"""Property tests: payload repair laws and CSV report round trips on generated text."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickpath.operators.clicks import repair_attributes
from clickpath.schemas import APP_EVENT
from tests.builders import T0

WS = " \t\r\n"


def repair_py(text):
    """The repair rule stated directly."""
    if text is None:
        return None
    t = text.strip(WS)
    if t.startswith("{{") and t.endswith("}}"):
        return t[1:-1]
    return text


payload_text = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('{}" :,ab\t\r\n é')), max_size=12),
    st.builds(lambda a, b, c: a + "{{" + b + "}}" + c, st.sampled_from(["", " ", "\t", "\n "]),
              st.text(alphabet=st.sampled_from(list('{}"a: ')), max_size=6), st.sampled_from(["", " ", "\r\n"])),
)

FAST = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(st.lists(payload_text, min_size=1, max_size=40))
def test_repair_matches_rule_and_twice_law(spark, texts):
    rows = [("u", f"e{i}", T0, "app_open", t, T0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, APP_EVENT)
    once = repair_attributes(df)
    twice = repair_attributes(once)
    got_once = {r["eventId"]: r["attributes"] for r in once.collect()}
    got_twice = {r["eventId"]: r["attributes"] for r in twice.collect()}
    for i, t in enumerate(texts):
        assert got_once[f"e{i}"] == repair_py(t)
        differs = got_once[f"e{i}"] != got_twice[f"e{i}"]
        stripped = None if t is None else t.strip(WS)
        assert differs == (stripped is not None and stripped.startswith("{{{") and stripped.endswith("}}}"))


report_text = st.text(alphabet=st.sampled_from(list('ab ,"\n\r;é日')), min_size=1, max_size=10)
