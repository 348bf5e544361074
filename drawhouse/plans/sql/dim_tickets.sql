SELECT id, amount::DOUBLE AS amount, fee::DOUBLE AS fee, winnings::DOUBLE AS winnings FROM tickets
