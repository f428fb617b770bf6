SELECT dat_lote, greatest(member_since, branch_since) AS released_on,
    * EXCLUDE (dat_lote, raw, member_since, branch_since, reasons)
FROM assessed_transactions
WHERE starts_with(reasons, 'unknown_') AND member_since IS NOT NULL AND branch_since IS NOT NULL
