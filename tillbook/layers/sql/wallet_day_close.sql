SELECT branch_name, date, myphone, wallet_end FROM {wallet_day_snapshot}
