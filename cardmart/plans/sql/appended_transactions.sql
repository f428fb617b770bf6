-- The delivered transactions that reach staging, without their ids.
SELECT * EXCLUDE (raw, member_since, branch_since, reasons) FROM assessed_transactions WHERE reasons = ''
