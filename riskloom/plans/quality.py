"""Jobs that profile the payment tables and run data quality checks on them."""

import json
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import Record, materialised, create_summary_df, union_all
from riskloom.operators.quality import (
    QualityLimits,
    ValidationFailed,
    contract_violations,
    identity_coverage,
    profile_merged,
    profile_table,
    validation_report,
)
from riskloom.schema import column_role
from riskloom.session import run_in_parallel
from riskloom.sources import uploads
from riskloom.sources.folders import resolve_output_folder, read_document
from riskloom.sources.tables import (
    read_payments,
    read_table,
    read_upload_lines,
    find_table_file,
    infer_numeric_types,
)

DATASETS = ("train", "test")


def merged_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, missing values, class balance and identity coverage of the training and test payments."""

    def compute_stats(dataset: str) -> Record:
        payments = read_payments(spark, data_dir, dataset)
        profile, coverage = run_in_parallel(
            spark,
            [partial(profile_merged, payments), partial(identity_coverage, payments)],
        )
        class_balance = {
            "n_fraud": profile.n_fraud,
            "n_legit": profile.n_legit,
            "fraud_rate": profile.fraud_rate,
        }
        return {
            "dataset": dataset,
            "n_rows": profile.n_rows,
            "n_cols": len(profile.fields),
            "missing_pct": profile.missing_pct(),
            **(class_balance if dataset == "train" else {}),
            **coverage,
            "identity_coverage": (
                coverage["n_with_identity"] / profile.n_rows if profile.n_rows else None
            ),
        }

    return create_summary_df(
        spark,
        run_in_parallel(
            spark, [partial(compute_stats, dataset) for dataset in DATASETS]
        ),
        "dataset string, n_rows bigint, n_cols int, missing_pct double, n_fraud bigint, n_legit bigint, "
        "fraud_rate double, n_identity_rows bigint, n_with_identity bigint, n_orphan_identities bigint, "
        "identity_coverage double",
    )


def column_profile(
    spark: SparkSession, data_dir: str, dataset: str = "train"
) -> DataFrame:
    """Return the role and missing-value statistics of each column in the merged payments."""
    profile = profile_merged(read_payments(spark, data_dir, dataset))
    sparse_columns = set(profile.mostly_missing())
    rows = [
        {
            "column_name": field.name,
            "column_no": index,
            "column_role": column_role(field),
            "n_missing": profile.n_missing(field.name),
            "missing_pct": profile.missing_pct(field.name),
            "mostly_missing": field.name in sparse_columns,
        }
        for index, field in enumerate(profile.fields)
    ]
    return create_summary_df(
        spark,
        rows,
        "column_name string, column_no int, column_role string, n_missing bigint, missing_pct double, "
        "mostly_missing boolean",
    )


def validate_merged_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: QualityLimits = QualityLimits(),
    raise_on_fail: bool = False,
) -> DataFrame:
    """Run the data quality checks on the training and test payments, and return one row per check.

    Always writes a JSON report per dataset. With ``raise_on_fail``, errors then raise ``ValidationFailed``;
    warnings never do. Column types of CSV tables are inferred from their values.
    """
    output = resolve_output_folder(spark, output_dir, "validation")

    def validate(dataset: str) -> Record:
        profile = profile_merged(
            read_payments(spark, data_dir, dataset, infer_types=True)
        )
        report = validation_report(profile, dataset == "train", limits)
        output.write_json(f"{dataset}_validation.json", report)
        return report

    reports = dict(
        zip(
            DATASETS,
            run_in_parallel(
                spark, [partial(validate, dataset) for dataset in DATASETS]
            ),
        )
    )
    errors = [
        f"{dataset}: {error}"
        for dataset, report in reports.items()
        for error in report["errors"]
    ]
    if errors and raise_on_fail:
        raise ValidationFailed(". ".join(errors))
    rows = [
        {"dataset": dataset, **check, "dataset_status": report["status"]}
        for dataset, report in reports.items()
        for check in report["checks"]
    ]
    schema = "dataset string, check_name string, observed double, outcome string, dataset_status string"
    return create_summary_df(spark, rows, schema)


def validate_csv_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transaction_files: str | None = None,
    identity_files: str | None = None,
    limits: QualityLimits = QualityLimits(),
    raise_on_fail: bool = False,
) -> DataFrame:
    """Merge the latest uploaded records as raw strings, and run the data quality checks on the result.

    Reads ``upload_lines``, or the CSV files in ``data_dir`` matching the ``transaction_files`` and
    ``identity_files`` patterns. Returns one row per check, with the offending columns. Always writes a JSON
    report. A non-numeric value in a numeric column produces a warning, never an exception.
    """
    patterns = {"transaction": transaction_files, "identity": identity_files}
    file_dfs = [
        uploads.read_delivered_files(spark, f"{data_dir}/{glob}", kind)
        for kind, glob in patterns.items()
        if glob
    ]
    validated_df = materialised(
        uploads.check_lines(
            union_all(file_dfs) if file_dfs else read_upload_lines(spark, data_dir)
        )
    )
    latest_df = uploads.latest_versions(
        uploads.versions(validated_df.where("verdict IN ('ok', 'bad_number')"))
    )
    report = validation_report(
        profile_table(infer_numeric_types(uploads.merged_texts(latest_df))),
        True,
        limits,
    )
    resolve_output_folder(spark, output_dir, "delivery-validation").write_json(
        "delivery_validation.json", report
    )
    if report["errors"] and raise_on_fail:
        raise ValidationFailed(". ".join(report["errors"]))
    flagged_cols = {
        "missing_values": report["mostly_missing_columns"],
        "numeric_types": report["non_numeric_columns"],
    }
    rows = [
        {
            **check,
            "offenders": ",".join(flagged_cols.get(check["check_name"], ())),
            "dataset_status": report["status"],
        }
        for check in report["checks"]
    ]
    schema = "check_name string, observed double, outcome string, offenders string, dataset_status string"
    return create_summary_df(spark, rows, schema)


def check_schema_contract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contract_path: str | None = None,
    raise_on_fail: bool = False,
) -> DataFrame:
    """Validate the raw tables against a JSON contract of columns, types, row counts and label values.

    Defaults to the ``schema_contract.json`` in this package. A missing table is recorded as a warning
    in the written report and does not fail validation.
    """
    if contract_path is None:
        contract = json.loads(
            resources.files(__package__).joinpath("schema_contract.json").read_text()
        )
    else:
        contract = read_document(spark, contract_path)
    missing_tables = [
        name for name in contract if find_table_file(spark, data_dir, name) is None
    ]
    rule_results = [
        {
            "table_name": name,
            "rule": rule,
            "subject": subject,
            "violations": count,
            "passed": count == 0,
        }
        for name, rules in contract.items()
        if name not in missing_tables
        for rule, subject, count in contract_violations(
            read_table(spark, data_dir, name, infer_types=True), rules
        )
    ]
    errors = [
        "{table_name} breaks {rule} for {subject}".format(**row)
        for row in rule_results
        if not row["passed"]
    ]
    status = "FAIL" if errors else "PASS"
    warnings = [f"Table {name} is absent" for name in missing_tables]
    report = {
        "status": status,
        "errors": errors,
        "warnings": warnings,
        "rules": rule_results,
    }
    resolve_output_folder(spark, output_dir, "schema-check").write_json(
        "schema_report.json", report
    )
    if errors and raise_on_fail:
        raise ValidationFailed(". ".join(errors))
    return create_summary_df(
        spark,
        [{**row, "overall_status": status} for row in rule_results],
        "table_name string, rule string, subject string, violations bigint, passed boolean, overall_status string",
    )
