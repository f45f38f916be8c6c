"""Declarative field lists: one list per dataset yields the raw schema, the payload
decoder (provider key -> column) and the staging casts.

Provider keys are the camelCase of the column name; the exceptions are listed in
``PROVIDER_KEY_EXCEPTIONS``.
"""

from __future__ import annotations

# Balance-sheet measures, in table order.
BALANCE_SHEET_MEASURES = [
    "total_assets", "total_current_assets", "cash_and_cash_equivalents_at_carrying_value",
    "cash_and_short_term_investments", "inventory", "current_net_receivables",
    "total_non_current_assets", "property_plant_equipment",
    "accumulated_depreciation_amortization_ppe", "intangible_assets",
    "intangible_assets_excluding_goodwill", "goodwill", "investments",
    "long_term_investments", "short_term_investments", "other_current_assets",
    "other_non_current_assets", "total_liabilities", "total_current_liabilities",
    "current_accounts_payable", "deferred_revenue", "current_debt", "short_term_debt",
    "total_non_current_liabilities", "capital_lease_obligations", "long_term_debt",
    "current_long_term_debt", "long_term_debt_noncurrent", "short_long_term_debt_total",
    "other_current_liabilities", "other_non_current_liabilities",
    "total_shareholder_equity", "treasury_stock", "retained_earnings", "common_stock",
    "common_stock_shares_outstanding",
]

# Cash-flow measures as staged (24), in staged order.
CASH_FLOW_MEASURES = [
    "operating_cashflow", "payments_for_operating_activities",
    "proceeds_from_operating_activities", "change_in_operating_liabilities",
    "change_in_operating_assets", "depreciation_depletion_and_amortization",
    "capital_expenditures", "change_in_receivables", "change_in_inventory",
    "cashflow_from_investment", "cashflow_from_financing",
    "proceeds_from_repayments_of_short_term_debt", "payments_for_repurchase_of_common_stock",
    "payments_for_repurchase_of_equity", "payments_for_repurchase_of_preferred_stock",
    "dividend_payout", "dividend_payout_common_stock", "dividend_payout_preferred_stock",
    "proceeds_from_issuance_of_common_stock", "proceeds_from_issuance_of_preferred_stock",
    "proceeds_from_repurchase_of_equity", "change_in_cash_and_cash_equivalents",
    "change_in_exchange_rate", "net_income",
]

# The two extra cash-flow measures the lake keeps and staging drops.
CASH_FLOW_LAKE_ONLY = ["proceeds_from_issuance_of_long_term", "proceeds_from_sale_of_treasury_stock"]

# Income-statement measures, in table order.
INCOME_STATEMENT_MEASURES = [
    "gross_profit", "total_revenue", "cost_of_revenue", "cost_of_goods_and_services_sold",
    "operating_income", "selling_general_and_administrative", "research_and_development",
    "operating_expenses", "investment_income_net", "net_interest_income", "interest_income",
    "interest_expense", "non_interest_income", "other_non_operating_income", "depreciation",
    "depreciation_and_amortization", "income_before_tax", "income_tax_expense",
    "interest_and_debt_expense", "net_income_from_continuing_operations",
    "comprehensive_income_net_of_tax", "ebit", "ebitda", "net_income",
]

EARNINGS_MEASURES = ["reported_eps", "estimated_eps", "surprise", "surprise_percentage"]

# Provider keys that are not the plain camelCase of the column name.
PROVIDER_KEY_EXCEPTIONS = {
    "price_range": "range",
    "change_value": "change",
    "exchange_code": "exchange",
    "reported_eps": "reportedEPS",
    "estimated_eps": "estimatedEPS",
    "accumulated_depreciation_amortization_ppe": "accumulatedDepreciationAmortizationPPE",
    "cost_of_goods_and_services_sold": "costofGoodsAndServicesSold",
    "proceeds_from_issuance_of_long_term": "proceedsFromIssuanceOfLongTermDebtAndCapitalSecurities",
    "proceeds_from_sale_of_treasury_stock": "proceedsFromSalesOfTreasuryStock",
}


def provider_key(column: str) -> str:
    """Provider (JSON) key for a column name."""
    if column in PROVIDER_KEY_EXCEPTIONS:
        return PROVIDER_KEY_EXCEPTIONS[column]
    head, *rest = column.split("_")
    return head + "".join(part[:1].upper() + part[1:] for part in rest)


# Report endpoints: measure columns and the two array names of a payload.
REPORT_ENDPOINTS = {
    "earnings": {
        "arrays": ("annualEarnings", "quarterlyEarnings"),
        "text": ["reported_date", "report_time"],
        "measures": EARNINGS_MEASURES,
        "table": "earnings_reports",
    },
    "balance_sheet": {
        "arrays": ("annualReports", "quarterlyReports"),
        "text": ["reported_currency"],
        "measures": BALANCE_SHEET_MEASURES,
        "table": "balance_sheets",
    },
    "cash_flow": {
        "arrays": ("annualReports", "quarterlyReports"),
        "text": ["reported_currency"],
        "measures": [*CASH_FLOW_MEASURES, *CASH_FLOW_LAKE_ONLY],
        "table": "cash_flows",
    },
    "income_statement": {
        "arrays": ("annualReports", "quarterlyReports"),
        "text": ["reported_currency"],
        "measures": INCOME_STATEMENT_MEASURES,
        "table": "income_statements",
    },
}

# Company profile columns as landed: (column, type).
PROFILE_FIELDS = [
    ("company_name", "string"), ("price", "double"), ("market_cap", "double"),
    ("beta", "double"), ("last_dividend", "double"), ("price_range", "string"),
    ("change_value", "double"), ("change_percentage", "double"), ("volume", "double"),
    ("average_volume", "double"), ("currency", "string"), ("cik", "string"),
    ("isin", "string"), ("cusip", "string"), ("exchange_full_name", "string"),
    ("exchange_code", "string"), ("industry", "string"), ("sector", "string"),
    ("ceo", "string"), ("website", "string"), ("description", "string"),
    ("country", "string"), ("full_time_employees", "double"), ("phone", "string"),
    ("address", "string"), ("city", "string"), ("state", "string"), ("zip", "string"),
    ("image", "string"), ("ipo_date", "timestamp_ntz"), ("default_image", "boolean"),
    ("is_etf", "boolean"), ("is_actively_trading", "boolean"), ("is_adr", "boolean"),
    ("is_fund", "boolean"),
]

PROFILE_FLAGS = ["default_image", "is_etf", "is_actively_trading", "is_adr", "is_fund"]
