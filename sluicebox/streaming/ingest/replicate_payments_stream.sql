-- uses: live_payments
FROM live_payments
