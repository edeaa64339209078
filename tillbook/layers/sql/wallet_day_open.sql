SELECT branch_name, date, myphone, wallet_start FROM {wallet_day_snapshot}
