SELECT DISTINCT myphone, left(myphone, 3) AS wallet_prefix FROM {raw}
