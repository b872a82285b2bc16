"""Site billing policy: the constants a deployment configures.

Everything here is a parameter of the billing jobs rather than code, so another
site changes these values and not the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class BillingPolicy:
    # Usage feeds of a month, in the rank order that fixes the input order.
    feed_names: tuple[str, ...] = ("ktest", "kprod", "kedu", "kbcn", "VM Compute", "VM Storage")
    # Legacy cluster names and the current name each maps to.
    legacy_clusters: dict[str, str] = field(
        default_factory=lambda: {"LEGACY-VM": "vmcloud", "LEGACY-K8S": "kprod", "LEGACY-K8S-EDU": "kedu"}
    )
    # Clusters whose usage is never billable unless a rule overrides it.
    nonbillable_clusters: tuple[str, ...] = ("ktest", "kbcn")
    # Cluster whose lines make up the test-cluster report.
    test_cluster: str = "ktest"
    # SU types on which the new-PI credit may not be spent.
    credit_excluded_su_types: tuple[str, ...] = ("K8s GPU-A100", "VM GPU-A100", "K8s GPU-H100", "VM GPU-H100")
    # SU types listed in the vendor report.
    vendor_report_su_types: tuple[str, ...] = ("K8s GPU-A100", "VM GPU-A100", "K8s GPU-H100", "Metal GPU-H100")
    # Vendor charge: SU type substring and the rate name that prices it, first match wins.
    vendor_rates: tuple[tuple[str, str], ...] = (
        ("GPU-A100", "Vendor GPU-A100 Charge"),
        ("GPU-H100", "Vendor GPU-H100 Charge"),
    )
    # Institution whose PIs receive the monthly subsidy and the sponsor report.
    sponsor_institution: str = "Bayview University"
    # Credit codes appended to a line's credit_code by each credit.
    su_credit_code: str = "0005"
    new_pi_credit_code: str = "0002"
    # Names of the rates table entries the pipeline looks up.
    new_pi_credit_rate: str = "New PI Credit"
    partner_limit_rate: str = "Limit New PI Credit to Partners"
    subsidy_rate: str = "Sponsor Subsidy"
    # Spend a prepaid group's balance on its payable lines only.
    prepay_payable_only: bool = False
    # Remove a group's old debit for the month when closing it again spends nothing.
    clear_unspent_debits: bool = False
    # Sum the group draw per project in the sponsor report; otherwise its first line's.
    sum_project_draws: bool = False
    # Lines per ordered chunk: budgets of one key are spent chunk by chunk in
    # parallel, so a key holding a large share of all lines never lands in one task.
    chunk_lines: int = 1_000_000
    # Statement documents one write task creates: each document is its own
    # file, so this bounds the files a single task opens and commits.
    statements_per_task: int = 200


DEFAULT_POLICY = BillingPolicy()
