"""Annotation (GTF-style) and BED6 text files: parsing, anchors, tiles and a BED round trip."""

from __future__ import annotations

from tessera.operators import tiling
from tessera.sources.annotation import protein_coding_genes, read_annotation_text
from tessera.sources.bed import read_bed, write_tiles_bed

# made-up annotation lines in the file layout: 1-based, end-inclusive coordinates
GTF = "\n".join([
    "# a comment line",
    'chr8\tsrc\tgene\t3001\t6000\t.\t+\t.\tgene_id "g1"; gene_type "protein_coding"; gene_name "A";',
    'chr8\tsrc\tgene\t4001\t7000\t.\t-\t.\tgene_id "g2"; gene_type "protein_coding"; gene_name "B";',
    'chr8\tsrc\tgene\t5001\t8000\t.\t+\t.\tgene_id "g3"; gene_type "protein_coding"; gene_name "C";',
    'chr8\tsrc\tgene\t7001\t10000\t.\t+\t.\tgene_id "g4"; gene_type "protein_coding"; gene_name "D";',
    'chr8\tsrc\tgene\t7001\t10000\t.\t+\t.\tgene_id "g4"; gene_type "protein_coding"; gene_name "D";',
    'chr8\tsrc\texon\t3001\t3500\t.\t+\t.\tgene_id "g1"; gene_type "protein_coding"; gene_name "A";',
    'chr8\tsrc\tgene\t9001\t9500\t.\t+\t.\tgene_id "g5"; gene_type "lncRNA"; gene_name "E";',
]) + "\n"


def test_annotation_text_to_anchors_and_tiles(spark, tmp_path):
    path = tmp_path / "anno.gtf"
    path.write_text(GTF)
    genes = protein_coding_genes(read_annotation_text(spark, str(path)))
    assert sorted((r.gene_name, r.start0, r.end0) for r in genes.collect()) == [
        ("A", 3000, 6000), ("B", 4000, 7000), ("C", 5000, 8000), ("D", 7000, 10000)]
    anchors = {r.gene_name: r.anchor for r in tiling.start_site_anchors(genes).collect()}
    assert anchors == {"A": 3000, "B": 7000, "C": 5000, "D": 7000}
    tiles = tiling.gene_start_tiles(genes, 2000, 250, 1000).collect()
    assert len(tiles) == 4 * 8
    a = sorted((t.offset, t.start, t.end) for t in tiles if t.name == "A")
    assert a[0] == (-1000, 2000, 3000) and a[-1] == (750, 3750, 4750)


def test_bed_round_trip_and_peak_tiles(spark, tmp_path):
    # made-up peak lines: two per contig, score 0 and strand '.'
    bed = tmp_path / "peaks.bed"
    bed.write_text("".join(f"{c}\t{s}\t{s + 3000}\t.\t0\t.\n" for c in ("chr1", "chr8", "chr9")
                           for s in (5000, 10000)))
    tiles = tiling.peak_tiles(read_bed(spark, str(bed)))
    rows = tiles.collect()
    assert len(rows) == 6 and all(r.offset == 0 and r.anchor == r.start for r in rows)
    out = str(tmp_path / "tiles_bed")
    write_tiles_bed(tiles, out)
    back = read_bed(spark, out).collect()
    assert sorted(tuple(r) for r in back) == sorted((r.contig, r.start, r.end, r.name, r.offset, r.strand)
                                                    for r in rows)
