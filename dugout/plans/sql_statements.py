"""Composition of the equivalent DuckDB statements into standalone queries.

Each model's DuckDB statement reads upstream models by name. ``standalone``
wraps a model's statement with the statements of everything it depends on as
common table expressions, so the result runs directly over the raw tables.
"""

from __future__ import annotations

from dugout.plans import checks, ingest, league, reports, scoring

# model -> (statement, upstream models)
STATEMENTS: dict[str, tuple[str, tuple[str, ...]]] = {
    "daily_schedule": (ingest.DAILY_SCHEDULE_SQL, ()),
    "daily_box_scores": (ingest.DAILY_BOX_SCORES_SQL, ("daily_schedule",)),
    "current_schedule": (scoring.CURRENT_SCHEDULE_SQL, ("daily_schedule",)),
    "typed_box_scores": (scoring.TYPED_BOX_SCORES_SQL, ("daily_box_scores",)),
    "scored_box_scores": (scoring.SCORED_BOX_SCORES_SQL,
                          ("typed_box_scores", "current_schedule")),
    "raw_transactions": (league.RAW_TRANSACTIONS_SQL, ()),
    "typed_transactions": (league.TYPED_TRANSACTIONS_SQL, ("raw_transactions",)),
    "team_map": (league.TEAM_MAP_SQL, ("typed_transactions",)),
    "transaction_ledger": (league.TRANSACTION_LEDGER_SQL,
                           ("typed_transactions", "team_map")),
    "roster_journey": (league.ROSTER_JOURNEY_SQL, ("transaction_ledger",)),
    "player_list": (league.PLAYER_LIST_SQL, ()),
    "latest_box_scores": (reports.LATEST_BOX_SCORES_SQL, ("daily_box_scores",)),
    "scored_lines": (reports.SCORED_LINES_SQL, ("latest_box_scores", "current_schedule")),
    "player_season_points": (reports.PLAYER_SEASON_POINTS_SQL, ("scored_lines",)),
    "weekly_top_scorers": (reports.WEEKLY_TOP_SCORERS_SQL, ("scored_lines",)),
    "trade_summary": (reports.TRADE_SUMMARY_SQL, ("transaction_ledger",)),
    "salary_increase_by_season": (reports.SALARY_INCREASE_BY_SEASON_SQL,
                                  ("transaction_ledger",)),
    "team_transaction_activity": (reports.TEAM_TRANSACTION_ACTIVITY_SQL,
                                  ("transaction_ledger",)),
    "pro_team_standings": (reports.PRO_TEAM_STANDINGS_SQL, ("current_schedule",)),
    "team_payroll_history": (reports.TEAM_PAYROLL_HISTORY_SQL, ("transaction_ledger",)),
    "player_rolling_form": (reports.PLAYER_ROLLING_FORM_SQL, ("scored_lines",)),
    "game_type_summary": (reports.GAME_TYPE_SUMMARY_SQL,
                          ("current_schedule", "latest_box_scores")),
    "orphan_box_scores": (checks.ORPHAN_BOX_SCORES_SQL,
                          ("latest_box_scores", "current_schedule")),
    "unmapped_players": (checks.UNMAPPED_PLAYERS_SQL, ("player_list",)),
    "schedule_changes": (checks.SCHEDULE_CHANGES_SQL, ("daily_schedule",)),
    "transaction_quarantine": (checks.TRANSACTION_QUARANTINE_SQL,
                               ("typed_transactions", "player_list", "team_map")),
    "hot_key_report": (checks.HOT_KEY_REPORT_SQL, ()),
    "player_salary_history": (reports.PLAYER_SALARY_HISTORY_SQL, ("transaction_ledger",)),
    "daily_ingest_audit": (checks.DAILY_INGEST_AUDIT_SQL, ("daily_box_scores",)),
    "position_leaderboard": (reports.POSITION_LEADERBOARD_SQL, ("scored_lines", "player_list")),
    "payload_corrections": (checks.PAYLOAD_CORRECTIONS_SQL, ("daily_box_scores",)),
    "missing_schedule_days": (checks.MISSING_SCHEDULE_DAYS_SQL, ("daily_schedule",)),
}


def register(name: str, statement: str, deps: tuple[str, ...] = ()) -> None:
    """Add a statement (reports define theirs beside their code)."""
    STATEMENTS[name] = (statement, deps)


def _order(name: str, seen: list[str]) -> None:
    for dep in STATEMENTS[name][1]:
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def standalone(name: str) -> str:
    """The statement of ``name`` with all upstream models as CTEs."""
    chain: list[str] = []
    _order(name, chain)
    upstream = chain[:-1]
    if not upstream:
        return STATEMENTS[name][0].strip()
    ctes = ",\n".join(f"{m} AS (\n{STATEMENTS[m][0].strip()}\n)" for m in upstream)
    return f"WITH {ctes}\nSELECT * FROM (\n{STATEMENTS[name][0].strip()}\n)"
