"""Region files: malformed lines are set aside with a reason, the others become tiles."""

from __future__ import annotations

from collections import Counter

from tessera.sources.region_files import checked_lines, take_in, tiles_from_files

#: Made up for the test: a few good lines among damaged ones.
BED = {"# a comment": None, "chr1\t10\t20\ta\t0\t+": "usable", "chr1\t10\t20\ta\t0": "fields", "chr1\t10\t20\ta\t0\t+\t": "fields", "": "fields",
       "chr1\t1x\t20\ta\t0\t+": "number", "chr1\t10\t99999999999999999999\ta\t0\t+": "number", "chr1\t10\t20\ta\t1.5\t+": "number",
       "chr1\t20\t20\ta\t0\t+": "interval", "chr1\t10\t20\ta\t0\t*": "strand", "chr1\t10\t20\t\t-250\t.": "usable"}
GENE = 'gene_name "{}"; gene_type "protein_coding";'
ANNOTATION = {"chr1\tx\tgene\t500\t900\t.\t+\t.\t" + GENE.format("A"): "usable", "chr1\tx\tgene\t500\t499\t.\t+\t.\t" + GENE.format("B"): "interval",
              "chr1\tx\tgene\t500\t500\t.\t-\t.\t" + GENE.format("C"): "usable", "chr1\tx\tgene\t\t500\t.\t-\t.\t" + GENE.format("D"): "number",
              "chr1\tx\texon\t500\t500\t.\t-\t.\t" + GENE.format("E"): "usable"}


def test_every_line_has_a_status(spark):
    for layout, lines in (("bed", BED), ("annotation", ANNOTATION)):
        found = checked_lines(spark.createDataFrame([(x,) for x in lines], "value string"), layout)
        assert {r.value: r.status for r in found.collect()} == {k: v for k, v in lines.items() if v}


def test_files_become_tiles(spark, tmp_path):
    paths = {"bed": tmp_path / "tiles.bed", "annotation": tmp_path / "genes.gtf"}
    for layout, lines in (("bed", BED), ("annotation", ANNOTATION)):
        paths[layout].write_text("\n".join([*lines, list(lines)[1]]) + "\n")  # one line twice
    found = take_in(spark, {k: str(p) for k, p in paths.items()}, str(tmp_path / "out"))
    table = {(r.file, r.status): (r.lines, r.tiles) for r in found.collect()}
    for layout, lines, tiles in (("bed", BED, 2), ("annotation", ANNOTATION, 16)):
        counts = Counter(v for v in [*lines.values(), list(lines.values())[1]] if v)
        assert {s: n for (f, s), n in table.items() if f == layout} == {s: (n, tiles if s == "usable" else 0) for s, n in counts.items()}
    annotation, bed = str(paths["annotation"]), str(paths["bed"])
    assert {r.anchor for r in tiles_from_files(spark, annotation, bed).collect()} == {10, 260}  # the BED file comes first
    assert {r.anchor for r in tiles_from_files(spark, annotation, str(tmp_path / "none.bed")).collect()} == {499, 500}
