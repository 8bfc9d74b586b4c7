"""Data quality checks on the texts in the golden set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.operators.label_audits import with_prompt_digest
from leaksieve.operators.redaction import DEFAULT_SALT, findings, mask_samples
from leaksieve.operators.skew import salted_join
from leaksieve.session import checkpoint_frame
from leaksieve.taxonomy import Taxonomy


def find_label_conflicts(golden: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Find masked texts that are labelled with more than one sensitivity level in the golden set."""
    valid_lines = golden.where(taxonomy.is_level(F.col("sensitivity")))
    return (
        with_prompt_digest(mask_samples(valid_lines))
        .groupBy("prompt_digest", "sensitivity")
        .agg(F.expr("count(*) AS votes"), F.expr("min(line_no) AS first_line"))
        .withColumn("level_rank", taxonomy.rank(F.col("sensitivity")))
        .groupBy("prompt_digest")
        .agg(
            F.expr("min(first_line) AS first_line"),
            F.expr("sum(votes) AS lines"),
            F.expr("max_by(sensitivity, (votes, level_rank)) AS usual_level"),
            F.expr("sum(votes) - max(votes) AS dissenting"),
        )
        .where("dissenting > 0")
    )


def find_golden_values_in_samples(
    golden: DataFrame, samples: DataFrame, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Find sensitive values in golden lines that also occur in ``samples``, with their sample counts."""
    golden_findings = findings(golden.select("line_no", "text"), salt=salt)
    golden_fingerprints = checkpoint_frame(
        golden_findings.select("line_no", "label", "fingerprint").distinct()
    )
    sample_counts = (
        findings(samples.select("sample_id", "sent_at", "text"), salt=salt)
        .groupBy("fingerprint")
        .agg(
            F.expr("count(DISTINCT sample_id) AS samples"),
            F.expr("max(sent_at) AS last_seen"),
        )
    )
    matches = salted_join(
        golden_fingerprints, sample_counts, ["fingerprint"], ["line_no"]
    )
    return matches.select("line_no", "label", "fingerprint", "samples", "last_seen")
