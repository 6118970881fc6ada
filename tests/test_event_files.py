from collections import Counter

import pytest

from tests.oracle import norm
from tests.xml_model import shred
from timeslice.sources.xevent_files import read_event_files

EVENT = '<event name="lock" timestamp="2025-11-01T11:28:58.312Z"><data name="mode"><value>3</value><text> &lt;X&gt;\n</text></data><action name="id"><value> é </value></action></event>'
ROOT = "RingBufferTarget"
# Made-up logs, sound and faulty.
FILES = {
    "sound": f"<{ROOT}>{EVENT}\n{EVENT}</{ROOT}>\n",
    "declared": f'<?xml version="1.0"?>\n<!-- log --><{ROOT} truncated="0">\n{EVENT * 50}\n</{ROOT}><!-- end -->',
    "empty events": f'<{ROOT}><event/><event name="a"/>{EVENT}<event name="b"></event><event/></{ROOT}>',
    "no events": f"<{ROOT}></{ROOT}>",
    "closed at once": f'<{ROOT} a="1" />',
    "cut after an event": f"<{ROOT}>{EVENT * 3}",
    "cut inside an event": f"<{ROOT}>{EVENT * 3}{EVENT[:90]}",
    "cut between parts": f"<{ROOT}>{EVENT}" + EVENT[: EVENT.index("<action")],
    "broken event": f"<{ROOT}>{EVENT * 30}<event><data></event>{EVENT}</{ROOT}>",
    "two roots": f"<{ROOT}>{EVENT}</{ROOT}><{ROOT}>{EVENT}</{ROOT}>",
    "text after the end": f"<{ROOT}>{EVENT}</{ROOT}>{EVENT}",
    "other root": f"<Other>{EVENT}</Other>",
    "longer name": f"<{ROOT}s>{EVENT}</{ROOT}s>",
    "no markup": "plain text",
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / f"{name}.xml").write_text(text, encoding="utf-8")
    return str(tmp_path)


@pytest.mark.parametrize("split", ["128m", "100b"])
def test_files_equal_python_parser(spark, folder, split):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        events, faulty = read_event_files(spark, folder)
        got = Counter((r.file_path.rsplit("/", 1)[1][:-4].replace("%20", " "), *(norm(v) for v in r[1:])) for r in events.collect())
        reported = {r.file_path.rsplit("/", 1)[1][:-4].replace("%20", " ") for r in faulty.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows, bad = shred([(name, "", text) for name, text in FILES.items()])
    other = {"other root", "longer name"}
    assert got == Counter(tuple(norm(v) for v in (r[0], *r[3:])) for r in rows if r[0] not in other)
    assert reported == bad | other
